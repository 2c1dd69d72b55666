SELECT * FROM ${latest_merchants}
