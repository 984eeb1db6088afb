"""cardwatch: card-payment monitoring as composable Spark DataFrame operators.

Decode landed or streamed JSON transactions, divert unusable messages to a dead-letter
output, score each row with the high-amount, risk-country and amount-spike rules, count
each user's transactions in event-time windows, and merge all findings into one alert
table. Every operator is a ``DataFrame -> DataFrame`` function of built-in Spark
expressions that works on batch tables and on Structured Streaming alike.
"""

__version__ = "0.1.0"
