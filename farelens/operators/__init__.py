"""DataFrame operators over quote tables: curation, summaries, rankings,
quantiles, profiles and data-quality checks."""
