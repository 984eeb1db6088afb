"""Where data comes from and goes to: message topics (Kafka or record files) and result tables."""
