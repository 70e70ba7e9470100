"""DataFrame operators for any keyed data: joins, encoding, fitting, scoring and evaluation."""
