"""Reusable DataFrame -> DataFrame building blocks: aggregations, joins,
windows, the Arrow-batched image operator and segmenters."""
