"""DataFrame building blocks: archive selection, headers, pointings, catalogs, run logs, frames, measurement."""
