"""Text messages: cleaning, term statistics and a spam filter."""
