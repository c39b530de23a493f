"""postlens: topic clustering of social-media posts on Spark.

The library selects the posts of active users, derives account tables, cleans
captions and counts their words, turns posts into bag-of-words vectors,
clusters them with k-means, scores clusterings by within-cluster squared
error and silhouette, and describes each cluster by its words.

Every step is a function from DataFrames to DataFrames built on Spark SQL
expressions and MLlib, so Catalyst can prune columns, push filters into the
scan and choose join strategies.  Jobs in :mod:`postlens.plans` chain the
steps and write their result tables through :mod:`postlens.sources`.
"""

from postlens.session import workspace_dir

__all__ = ["workspace_dir"]
