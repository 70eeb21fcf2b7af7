"""Content planning reports on trends, video performance and competitor activity."""
