SELECT * FROM cells WHERE feature <> 'price'
