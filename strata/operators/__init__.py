"""DataFrame operators: decode, route, validate, fold, history, per-key scans."""
