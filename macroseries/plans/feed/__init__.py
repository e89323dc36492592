"""The raw feed: a log of frequent short polls that repeat and revise recent observations."""
