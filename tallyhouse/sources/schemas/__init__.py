"""Table schemas for each dataset. IDs are always 64-bit, monetary amounts are in won and timestamps are local."""
