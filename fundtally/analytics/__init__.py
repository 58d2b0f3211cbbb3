"""Controls and metrics built on the reconciled ledger, holdings and register."""
