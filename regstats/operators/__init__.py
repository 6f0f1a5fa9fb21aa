"""DataFrame-to-DataFrame operators: choices, reshaping, returns, assets, audits."""
