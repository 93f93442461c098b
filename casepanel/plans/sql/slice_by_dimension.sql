-- from: feed_typed.sql
SELECT * FROM typed
