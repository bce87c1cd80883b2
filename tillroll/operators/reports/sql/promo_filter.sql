SELECT * FROM pos_transactions WHERE promotion <> 'None'
