-- One Customer vertex per shopper.
SELECT user_id, first_name, last_name, address.city AS city, address.state AS state FROM shoppers
