SELECT unnest(['credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined'])
