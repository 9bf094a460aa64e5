"""The sales model: dimension and fact builds, the warehouse job, reports and query entry points."""
