"""Extract the main text of web pages with a recurrent model that labels text blocks."""
