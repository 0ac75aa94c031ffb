"""Models trained on logs and posts, using MLlib or plain aggregations."""
