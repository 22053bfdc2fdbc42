SELECT * FROM delivered_visits
