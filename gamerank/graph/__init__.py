"""The player win/loss graph and the algorithms that run on it."""
