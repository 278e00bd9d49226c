"""Change history from redelivered records: customer and policy versions, and claim lifecycles."""
