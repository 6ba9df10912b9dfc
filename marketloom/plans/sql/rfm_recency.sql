SELECT customer_unique_id, last_purchase, frequency, monetary::DOUBLE AS monetary, recency FROM people
