SELECT * EXCLUDE (is_trade, is_vat, is_base) FROM ${signed_lines} WHERE is_base
