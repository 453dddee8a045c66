SELECT exportid, firstnr, lastnr, linescount, totaldebit, totalcredit FROM transactions_total
