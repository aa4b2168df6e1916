SELECT * FROM upserted
