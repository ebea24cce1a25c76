"""The web-shop line feed as a restartable Structured Streaming job."""
