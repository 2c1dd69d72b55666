SELECT * FROM ${merchant_health} WHERE suspect
