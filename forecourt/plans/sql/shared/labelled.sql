SELECT * FROM adverts WHERE split = 'train'
