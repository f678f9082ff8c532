"""DataFrame operators: key scans, global ranks and chunks, paging, shards, merges."""
