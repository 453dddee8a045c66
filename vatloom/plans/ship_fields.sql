SELECT DISTINCT custsupid, COLUMNS('^Ship_') FROM ${party_details} WHERE custsupid IS NOT NULL
