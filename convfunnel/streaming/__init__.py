"""The funnel driven by Structured Streaming over the arriving conversion log."""
