"""DataFrame-to-DataFrame building blocks: conform specs, projections, filters, unions,
summaries and previews, size-checked joins and iterative graph algorithms."""
