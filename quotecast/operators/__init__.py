"""DataFrame -> DataFrame operators over bars, posts and messages."""
