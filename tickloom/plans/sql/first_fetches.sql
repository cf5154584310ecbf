-- Each article URL as it was first fetched.
SELECT * FROM articles QUALIFY seq = min(seq) OVER (PARTITION BY url)
