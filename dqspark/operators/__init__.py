"""Table operators: dedupe, validation, joins, aggregates and alerts."""
