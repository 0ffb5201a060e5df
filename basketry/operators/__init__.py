"""DataFrame-in, DataFrame-out operators: curation, client features, reports,
segmentation, basket mining, feed validation and profile merging."""
