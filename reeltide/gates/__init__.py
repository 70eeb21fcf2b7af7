"""Relevance gates that filter incoming videos by language, category, topic and audio language before storage."""
