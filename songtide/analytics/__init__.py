"""Dashboard reports on communities, posts, tracks and artists."""
