SELECT * FROM {{upsert_revisions}}
