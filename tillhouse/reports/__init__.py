"""Reports that analysts run on staging and the marts: revenue, fulfilment, returns, stock and customers."""
