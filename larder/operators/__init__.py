"""DataFrame transformations for reports, risk, pricing, ledgers and recommenders."""
