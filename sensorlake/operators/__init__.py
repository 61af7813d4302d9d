"""DataFrame operators: conforming, keys, quality rules, joins, profiles."""
