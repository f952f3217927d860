FROM ledger
QUALIFY row_number() OVER (PARTITION BY courier_key ORDER BY settlement_year DESC, settlement_month DESC) = 1
