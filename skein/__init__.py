"""skein: user-behaviour analytics on Spark.

Recommendation recall (user- and item-based collaborative filtering, ALS),
click-log profiles, rating neighbourhoods, k-means, follow-graph analysis,
text and order jobs, warehouse table maintenance, wide-column cell export,
masking, and windowed stream processing, all expressed as DataFrame plans.

Layout:
    sources    readers that turn raw tables, text and topics into typed frames
    functions  column expressions (parsing, masking, scores, distances)
    operators  reusable DataFrame operators (top-k, global ordering, cells)
    plans      the jobs themselves, one module per domain
    streaming  Structured Streaming jobs and replay-safe sinks
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
