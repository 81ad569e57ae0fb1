"""End-to-end jobs over the raw tables: each function takes the session and the folder
holding the tables, and returns the resulting DataFrame (writing any tables it must)."""
