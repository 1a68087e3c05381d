SELECT TIMESTAMPTZ '2024-01-25 18:00:00+00'
