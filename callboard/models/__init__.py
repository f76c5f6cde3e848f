"""Machine learning and heuristic models that infer information missing from the upstream feed."""
