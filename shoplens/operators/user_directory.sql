-- Per shopper: contact, address and devices sorted by device id.
SELECT user_id, email, address.street AS street, address.city AS city, address.state AS state,
       address.country AS country, address.zip AS zip,
       list_sort(list_transform(devices, lambda d: {'device_id': d.device_id, 'device_type': d.device_type})) AS devices
FROM shoppers
