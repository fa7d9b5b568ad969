-- However the batches are cut, the store ends as one ingest of all events would leave it.
SELECT * FROM (${use_counts})
