"""Query patterns that tolerate data skew and executor loss: joins, ranking, grouped maps and checkpointing."""
