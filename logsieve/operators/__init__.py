"""DataFrame operators: parse, routing and split, offsets and ledger, delivery, counts and quality reports."""
