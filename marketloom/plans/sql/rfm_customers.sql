SELECT * REPLACE (monetary::DOUBLE AS monetary) FROM people
