SELECT * FROM upsert_export_revisions
