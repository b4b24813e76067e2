"""How work is laid out across the cluster: ranking, dense ids, ordered folds and batch pipelines."""
