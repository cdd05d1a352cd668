SELECT table_name, n.row_count AS row_count_before, n.fob_usd AS fob_usd_before, e.row_count, e.fob_usd
FROM refresh_all_tables n JOIN refresh_all_tables__earlier e USING (table_name)
