"""DataFrame operators: payload flattening, cleaning, roles, scoring, joins, metrics, reports."""
