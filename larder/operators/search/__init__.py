"""Top-k search by inner product and cosine similarity, using cells as join keys to limit the candidate pairs.

A vector is a row with an `id` and two parallel arrays, `dims` and `weights`. Searches return *hits*: rows of
`query_id`, `item_id` and `score`.
"""
