SELECT * FROM delivered_complaints
