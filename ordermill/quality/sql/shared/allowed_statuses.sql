SELECT unnest([
    'delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created',
    'approved'
])
