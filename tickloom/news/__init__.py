"""Market news pipeline: turn raw feeds and pages into articles, trends, topics and categories."""
