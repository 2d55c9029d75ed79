"""DataFrame-to-DataFrame operators: views, ledger, dispatch, lifecycle, reports."""
