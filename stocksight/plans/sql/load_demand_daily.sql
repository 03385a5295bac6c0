SELECT * FROM demand
