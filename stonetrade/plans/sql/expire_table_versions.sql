SELECT 2 AS version, * FROM refresh_all_tables__older_bulletins
UNION ALL SELECT 3, * FROM refresh_all_tables
