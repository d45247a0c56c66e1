"""Layer jobs, analytic queries, reports and incremental maintenance."""
