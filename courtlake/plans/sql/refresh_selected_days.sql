SELECT * FROM published WHERE "day" IN (DATE '2024-12-17', DATE '2025-01-15')
