"""Main content extraction for web pages, using gradient-boosted trees over HTML elements."""
