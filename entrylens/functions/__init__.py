"""Column expressions: text cleaning, tags, dates, CSV records and neighbor lists."""
